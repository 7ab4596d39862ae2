with normal as (
  select trial_id, run_start,
    sum(w * a * a) as aa, sum(w * a * b) as ab, sum(w * a * c) as ac,
    sum(w * b * b) as bb, sum(w * b * c) as bc, sum(w * c * c) as cc,
    aa * (bb * cc - bc * bc) - ab * (ab * cc - bc * ac) + ac * (ab * bc - bb * ac) as determinant
  from _fitted_points
  group by trial_id, run_start
)
select trial_id, run_start,
  2.262157162798204 * sqrt((bb * cc - bc * bc) / determinant) as t_s_err,
  2.262157162798204 * sqrt((aa * cc - ac * ac) / determinant) as q_s_err,
  2.262157162798204 * sqrt((aa * bb - ab * ab) / determinant) as h_a_err,
  (ac * bc - ab * cc) / sqrt((bb * cc - bc * bc) * (aa * cc - ac * ac)) as ts_qs_corr
from fin_fit left join normal using (trial_id, run_start)
