SELECT * FROM ${require_endpoints} WHERE nullif(rideable_type, 'docked_bike') IS NOT NULL
