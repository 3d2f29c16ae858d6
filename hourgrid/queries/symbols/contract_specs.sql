-- uses: spec_observations
SELECT * EXCLUDE (fetched_at, payload_id, list_position)
FROM spec_observations
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, payload_id DESC, list_position DESC) = 1
