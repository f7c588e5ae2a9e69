-- The non-null shoes of the stored profiles.
SELECT athlete_id, shoe_no, shoe.name, shoe.start_date, coalesce(shoe.max_km, 600) AS max_km
FROM (SELECT athlete_id, unnest(shoes) AS shoe, generate_subscripts(shoes, 1) AS shoe_no FROM athletes)
WHERE shoe IS NOT NULL
