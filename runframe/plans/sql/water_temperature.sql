with bath as (select * from _records)
select trial_id, run_start, line_no, t_w_mean, t_sat, t_w, t_w_diff from ({_with_water})
