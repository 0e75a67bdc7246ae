-- Each request's signature under the present and the next secret of the demonstration site.
WITH secrets AS (
    SELECT secret,
           [unhex(array_to_string(
                [printf('%02x', xor(ascii(secret[i]), pad)) FOR i IN range(1, 65)], ''))
            FOR pad IN [54, 92]] AS padded
    FROM (VALUES ('demo-secret'), ('demo-secret-next')) known (secret)
),
sent AS (
    SELECT DISTINCT *,
           TRY_CAST(regexp_extract(x_timestamp, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS sent_at,
           if(sent_at >= 1000000000000, sent_at // 1000, sent_at) AS epoch_seconds,
           sha256(coalesce(request_body, '')) AS body_sha256
    FROM requisicao
)
SELECT sent.*, secret,
       sha256(padded[2] || unhex(sha256(padded[1] || encode(
           epoch_seconds || chr(10) || upper(http_method) || chr(10) || url_path || chr(10)
           || coalesce(url_query, '') || chr(10) || body_sha256)))) AS signature
FROM sent, secrets
