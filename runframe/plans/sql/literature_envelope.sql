select superheat,
  count(*) as n_curves,
  count(distinct paper_dir) as n_papers,
  quantile_cont(flux, 0.1) as flux_p10,
  quantile_cont(flux, 0.5) as flux_p50,
  quantile_cont(flux, 0.9) as flux_p90
from _resampled_curves
group by superheat
