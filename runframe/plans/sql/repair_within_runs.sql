with unrepaired as (select *, (trial_id, run_start) as scope from _records)
select trial_id, run_start, line_no, t_w1, t_w2, t_w3, pressure, n_filled, n_unfilled
from ({_filled})
