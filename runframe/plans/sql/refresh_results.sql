with timed as (select *, received_at > logged_at + interval 1 hour as late from _records),
unrepaired as (
  select *, 'all' as scope from timed
  where not late
  qualify row_number() over (partition by trial_id, run_start order by line_no desc) <= 9
),
bath as ({_filled}),
first_verdicts as (
  select trial_id, run_start,
    avg(t_w_diff) < 1.6
      and count(t_0 + t_1 + t_2 + t_3 + t_4 + t_5 + t_w1 + t_w2 + t_w3 + pressure) = count(*)
      as accepted
  from ({_with_water})
  group by trial_id, run_start
),
lateness as (
  select trial_id, run_start, count(*) filter (late) as n_late
  from timed semi join run_tails using (trial_id, run_start, line_no)
  group by trial_id, run_start
)
select trial_id, run_start, t_5, pressure, t_w, t_s, q_s, dt, n_late,
  accepted is not true as is_new
from run_results
join lateness using (trial_id, run_start)
left join first_verdicts using (trial_id, run_start)
