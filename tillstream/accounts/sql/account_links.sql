-- Both directions of every link between two accounts that share an address.
-- uses: checkouts
WITH held AS (
    SELECT DISTINCT customer_id, lower(trim(customer_email, ' ')) AS address
    FROM checkouts
    WHERE address <> ''
)
SELECT DISTINCT one.customer_id, other.customer_id AS linked_id
FROM held one JOIN held other USING (address)
WHERE one.customer_id <> other.customer_id
