select *,
  {_fin_shape},
  y - 25 - (t_s - 25) * a - q_s * b as residual,
  (t_s - 25) * a_h + q_s * b_h as c
from _tail_points join (select *, h_a as h from fin_fit) using (trial_id, run_start)
where t_s is not null
