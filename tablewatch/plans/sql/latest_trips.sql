-- Every trip once, as its latest load delivered it.
SELECT * FROM taxi_trips
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY _loaded_at DESC, _run_id DESC) = 1
