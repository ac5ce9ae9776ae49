-- Objects and contract dates per client.
-- uses: dim_objects
SELECT client_id, count(*) AS objects, min(contract_date) AS first_contract, max(contract_date) AS last_contract
FROM dim_objects
GROUP BY ALL
