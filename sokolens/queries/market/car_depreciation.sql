-- uses: priced_cars
SELECT make, count(*) AS advert_count, exp(regr_slope(ln(price_kes), age)) AS yearly_factor,
       exp(regr_intercept(ln(price_kes), age)) AS new_price_kes
FROM (SELECT *, year(scrape_date) - model_year AS age FROM priced_cars WHERE model_year IS NOT NULL)
GROUP BY make
HAVING count(DISTINCT age) >= 2
