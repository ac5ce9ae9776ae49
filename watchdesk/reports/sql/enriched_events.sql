-- Every event with its masked object and its type.
-- uses: raw_events, dim_objects, dim_event_types
SELECT event_id, dttm, object_id_anon, has_object_ref, mess_low, object_name, address, client_id, kateg_name,
       status_name, hardware_name, alarm_mess, category_name, is_alarm
FROM raw_events
LEFT JOIN dim_objects USING (object_id_anon)
LEFT JOIN dim_event_types USING (mess_low)
