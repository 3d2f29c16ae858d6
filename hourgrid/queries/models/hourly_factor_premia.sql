-- uses: research_panel
WITH hours AS (
    SELECT timestamp, count(*) AS symbols, avg(momentum) AS m, avg(funding_rate) AS f, avg(fwd_ret_1h) AS y,
           var_pop(momentum) AS mm, var_pop(funding_rate) AS ff, covar_pop(momentum, funding_rate) AS mf,
           covar_pop(momentum, fwd_ret_1h) AS my, covar_pop(funding_rate, fwd_ret_1h) AS fy,
           if(count(DISTINCT fwd_ret_1h) > 1, var_pop(fwd_ret_1h), NULL) AS yy,
           count(DISTINCT momentum) > 1 AND count(DISTINCT funding_rate) > 1 AS varied
    FROM research_panel
    WHERE is_active AND momentum + funding_rate + fwd_ret_1h IS NOT NULL
    GROUP BY timestamp
    HAVING symbols >= 5
), slopes AS (
    SELECT *, if(varied AND mf * mf <= 0.999999 * mm * ff, mm * ff - mf * mf, NULL) AS determinant,
           (my * ff - fy * mf) / determinant AS momentum_premium, (fy * mm - my * mf) / determinant AS funding_premium
    FROM hours
)
SELECT timestamp, symbols, y - momentum_premium * m - funding_premium * f AS intercept,
       momentum_premium, funding_premium, (momentum_premium * my + funding_premium * fy) / yy AS r_squared
FROM slopes
