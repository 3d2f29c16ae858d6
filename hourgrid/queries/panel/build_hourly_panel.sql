-- uses: panel_runs
SELECT * EXCLUDE (run) FROM panel_runs WHERE run = 'full'
