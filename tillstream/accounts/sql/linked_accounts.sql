-- uses: checkouts, account_links
WITH RECURSIVE reach(customer_id, reached_id) AS (
    SELECT customer_id, customer_id FROM checkouts
    UNION
    SELECT r.customer_id, l.linked_id
    FROM reach r JOIN account_links l ON l.customer_id = reached_id
)
SELECT customer_id, min(reached_id) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
