-- Groups of clients that share contract numbers.
WITH RECURSIVE contracts AS (
    SELECT DISTINCT kodorg, trim(ndog, ' ') AS contract FROM defobj WHERE kodorg IS NOT NULL AND contract NOT IN ('', 'б/н')
), edges AS (
    SELECT DISTINCT a.kodorg AS here, b.kodorg AS there FROM contracts a JOIN contracts b USING (contract)
), reached (client_id, origin) AS (
    SELECT kodorg, kodorg FROM defobj WHERE kodorg IS NOT NULL
    UNION
    SELECT there, origin FROM reached JOIN edges ON here = client_id WHERE there > origin
), clients AS (
    SELECT client_id, min(origin) AS group_id, (SELECT count(*) FROM defobj WHERE kodorg = client_id) AS cards
    FROM reached
    GROUP BY client_id
)
SELECT client_id, group_id, count(*) OVER whole AS group_clients, (sum(cards) OVER whole)::BIGINT AS group_cards
FROM clients
WINDOW whole AS (PARTITION BY group_id)
