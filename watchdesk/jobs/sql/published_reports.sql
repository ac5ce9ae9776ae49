-- Rows and covered facts of each dashboard report.
-- uses: enriched_events, alarm_conversion, enriched_alarms, outcome_counts, settlement_counts, client_contracts
SELECT 'events_enriched' AS report_name, count(*) AS report_rows, count(*) AS facts_covered FROM enriched_events
UNION ALL SELECT 'event_alarm_conversion', count(*), coalesce(sum(events), 0)::BIGINT FROM alarm_conversion
UNION ALL SELECT 'alarms_enriched', count(*), count(*) FROM enriched_alarms
UNION ALL SELECT 'alarm_outcomes', count(*), coalesce(sum(alarms), 0)::BIGINT FROM outcome_counts
UNION ALL SELECT 'objects_by_settlement', count(*), coalesce(sum(objects), 0)::BIGINT FROM settlement_counts
UNION ALL SELECT 'client_contract_profile', count(*), coalesce(sum(objects), 0)::BIGINT FROM client_contracts
