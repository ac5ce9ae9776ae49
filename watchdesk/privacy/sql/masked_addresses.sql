-- Each card's published address.
-- uses: address_parts, home_categories
SELECT grp, mdm,
       settlement || ', ' || CASE WHEN kateg IN (SELECT kod FROM home_categories) THEN '***'
                                  WHEN length(street) > 3 THEN street
                                  ELSE '***' END AS address
FROM defobj JOIN address_parts USING (grp, mdm)
