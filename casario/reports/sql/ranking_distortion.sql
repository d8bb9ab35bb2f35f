WITH published AS (
    SELECT region, format('{:,.2f}', avg(price_per_sqm)) AS published_mean,
           (rank() OVER (ORDER BY published_mean DESC NULLS LAST))::INTEGER AS published_rank
    FROM clean
    GROUP BY region),
corrected AS (
    SELECT region, avg(price_per_sqm) AS corrected_mean,
           (rank() OVER (ORDER BY round(corrected_mean, 2) DESC))::INTEGER AS corrected_rank
    FROM measured_listings
    WHERE regexp_full_match(size_text, '[0-9]+m²')
    GROUP BY region)
SELECT published.*, corrected_mean, corrected_rank, published_rank - corrected_rank AS places_gained
FROM published LEFT JOIN corrected ON published.region IS NOT DISTINCT FROM corrected.region
