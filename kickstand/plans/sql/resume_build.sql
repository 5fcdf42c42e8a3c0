SELECT *, mart IN ('fct_trips', 'dim_stations') AS reused
FROM build_warehouse
