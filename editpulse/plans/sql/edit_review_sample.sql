WITH e AS (SELECT DISTINCT ON (recv_id) * FROM (@EDITS@) WHERE url <> ''),
     d AS (SELECT *, -ln((('0x' || substr(sha256('1:' || recv_id), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496::DOUBLE)
                     / (abs(delta::HUGEINT)::DOUBLE + 1) AS draw FROM e)
SELECT channel, recv_id, ts, url, topic, editor, delta, draw FROM d
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY draw, recv_id) <= 100
