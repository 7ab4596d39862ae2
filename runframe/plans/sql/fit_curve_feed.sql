with lengths as (select trial_id, max(x) as reach from sensor_positions group by trial_id),
grid as (
  select *, unnest(range(21))::int as step_no from _plotted_runs left join lengths using (trial_id)
),
shaped as (
  select *, step_no / 20 * reach as x,
    {_fin_shape}
  from grid
)
select trial_id, slot, step_no, run_start, x,
  25 + (t_s - 25) * a + q_s * b as temperature,
  sqrt(
    pow(a * t_s_err, 2) + pow(b * q_s_err, 2) + pow(((t_s - 25) * a_h + q_s * b_h) * h_a_err, 2)
  ) as band
from shaped
