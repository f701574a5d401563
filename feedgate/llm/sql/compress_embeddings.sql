-- Product quantisation by comparing every part with every entry: four rounds of k-means, then a last assignment.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, [floor(1024 * x::DOUBLE)::HUGEINT FOR x IN embedding] AS whole
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
shape AS (SELECT (max(len(whole)) + 3) // 4 AS width FROM usable),
components AS MATERIALIZED (
    SELECT vec_id, place // width AS part, place, coalesce(whole[place + 1], 0) AS x
    FROM usable, shape, unnest(range(4 * width)) AS places (place)
),
starts AS (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM usable QUALIFY entry < 256),
codebooks AS (
    SELECT 0 AS round, part, entry, place, x AS centre FROM starts JOIN components USING (vec_id)
    UNION ALL
    (
        WITH distances AS (
            SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
            FROM components JOIN codebooks USING (part, place)
            WHERE round < 4
            GROUP BY ALL
        ),
        nearest AS (SELECT vec_id, part, arg_min(entry, 256 * distance + entry) AS entry FROM distances GROUP BY ALL),
        sums AS (
            SELECT entry, place, sum(x) AS total, count(*) AS n
            FROM nearest JOIN components USING (vec_id, part)
            GROUP BY ALL
        )
        SELECT round + 1, part, entry, place, coalesce((total - (total % n + n) % n) // n, centre)
        FROM codebooks LEFT JOIN sums USING (entry, place)
        WHERE round < 4
    )
),
learned AS (FROM codebooks WHERE round = 4),
last_distances AS (
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN learned USING (part, place)
    GROUP BY ALL
),
assigned AS (
    SELECT vec_id, part, arg_min(entry, 256 * distance + entry) AS entry, min(distance) AS distance
    FROM last_distances
    GROUP BY ALL
),
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM assigned
    GROUP BY ALL
)
SELECT
    vec_id,
    code,
    error,
    (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM learned) AS codebooks_sha256
FROM coded JOIN usable USING (vec_id)
