with laws as (
  select paper_dir, fig_dir, dataset,
    regr_slope(ln(flux), ln(dt)) as exponent,
    regr_intercept(ln(flux), ln(dt)) as log_factor,
    pow(corr(ln(flux), ln(dt)), 2) as r_squared
  from literature_table
  where dt > 0 and flux > 0
  group by all
  having count(distinct dt) >= 3 and count(distinct flux) >= 2
),
curves as (
  select paper_dir, fig_dir, dataset,
    count(*) filter (dt > 0 and flux > 0) as n_points,
    max(flux) filter (dt > 0 and flux > 0) as peak_flux
  from literature_table
  group by all
)
select * from curves left join laws using (paper_dir, fig_dir, dataset)
