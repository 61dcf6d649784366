list_transform(
    [@number($value)],
    lambda n: try_cast(
        floor(n) + CASE WHEN n - floor(n) > 0.5 OR (n - floor(n) = 0.5 AND floor(n) % 2 != 0)
                        THEN 1 ELSE 0 END AS BIGINT)
)[1]
