-- uses: net_sales_crc
WITH yearly AS (
    SELECT product, currency, year(doc_date)::INT AS year, sum(quantity) AS units,
           sum(amount) AS amount, sum(amount_crc) AS crc
    FROM net_sales_crc WHERE product IS NOT NULL AND amount_crc IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT product, currency, year, coalesce(prior.crc, 0) AS previous_crc,
           coalesce(now.crc, 0) AS sales_crc,
           coalesce(now.units > 0 AND prior.units > 0 AND now.amount > 0 AND prior.amount > 0, false)
               AS comparable,
           now.units::DOUBLE / prior.units::DOUBLE AS volume_factor,
           now.amount::DOUBLE / prior.amount::DOUBLE AS amount_factor
    FROM yearly AS now
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM yearly) AS prior USING (product, currency, year)
)
SELECT product, currency, year, previous_crc, sales_crc, comparable,
       if(comparable, previous_crc * (volume_factor - 1), 0) AS volume_effect,
       if(comparable, previous_crc * (amount_factor - volume_factor), 0) AS price_effect,
       if(comparable AND currency <> 'CRC', sales_crc - previous_crc * amount_factor, 0)
           AS rate_effect,
       if(comparable, 0, sales_crc - previous_crc)::DOUBLE AS other_effect
FROM paired
WHERE year > (SELECT min(year) FROM yearly) AND year <= (SELECT max(year) FROM yearly)
