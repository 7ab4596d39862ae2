-- The uploaded lines with NaN as null, and how many readings each has. DuckDB may answer `isnan`
-- from Parquet statistics that leave NaN out, hence `isfinite`.
select *,
  list_count([volts, amps, t_0, t_1, t_2, t_3, t_4, t_5, t_w1, t_w2, t_w3, pressure]) as n_readings
from (
  select trial_id, run_start, line_no, logged_at, received_at,
    if(isfinite(volts), volts, null) as volts,
    if(isfinite(amps), amps, null) as amps,
    if(isfinite(t_0), t_0, null) as t_0,
    if(isfinite(t_1), t_1, null) as t_1,
    if(isfinite(t_2), t_2, null) as t_2,
    if(isfinite(t_3), t_3, null) as t_3,
    if(isfinite(t_4), t_4, null) as t_4,
    if(isfinite(t_5), t_5, null) as t_5,
    if(isfinite(t_w1), t_w1, null) as t_w1,
    if(isfinite(t_w2), t_w2, null) as t_w2,
    if(isfinite(t_w3), t_w3, null) as t_w3,
    if(isfinite(pressure), pressure, null) as pressure
  from run_records
)
