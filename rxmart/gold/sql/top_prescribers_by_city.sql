-- The first five prescribers of each city.
-- uses: city_ranking
SELECT * FROM city_ranking WHERE rank_in_city <= 5
