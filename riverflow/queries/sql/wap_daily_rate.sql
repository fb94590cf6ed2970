-- uses: daily_take_curves
SELECT wap, obs_date, usage_rate FROM daily_take_curves WHERE NOT zero_filled
