-- uses: build_hourly_panel
SELECT *
FROM build_hourly_panel
WHERE timestamp BETWEEN TIMESTAMP '2022-01-03' AND TIMESTAMP '2022-02-01' AND symbol IN ('ZORVAQUSDT', 'QUELMIXUSDT')
