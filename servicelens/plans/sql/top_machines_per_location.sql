SELECT location, machine, requests, spend, rank FROM (
    SELECT location, machine, count(*)::BIGINT AS requests, sum(cost)::DECIMAL(29,4) AS spend,
           row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, machine)::INT AS rank
    FROM clean_requests WHERE location IS NOT NULL AND machine IS NOT NULL
    GROUP BY location, machine
) WHERE rank <= 10
