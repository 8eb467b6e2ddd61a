WITH latest_customers AS (
    SELECT * FROM customer_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY snapshot_date DESC, row_id DESC) = 1
), named AS (
    SELECT customer_id, postcode,
        lower(trim(regexp_replace(name, '[ \t\r\n\x{a0}]+', ' ', 'g'), ' ')) AS cleaned
    FROM latest_customers
    WHERE cleaned <> '' AND postcode <> ''
), pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, a.postcode,
        regexp_extract_all(a.cleaned, '(?s).') AS x, regexp_extract_all(b.cleaned, '(?s).') AS y,
        list_distinct(x || y) AS alphabet
    FROM named a JOIN named b ON a.postcode = b.postcode AND a.customer_id < b.customer_id
)
-- DuckDB counts edits in bytes, so each pair's code points are first mapped to single bytes.
SELECT customer_id_a, customer_id_b, postcode, levenshtein(
    array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
    array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''))::INT AS distance
FROM pairs
WHERE distance <= 2
