-- For a catalogue whose channels are the twelve readings.
select trial_id, run_start, quantity,
  count(amount) as n_values,
  {_catalogued_amount} as amount,
  null::varchar as first_text
from stage_runs unpivot include nulls (
  amount for quantity in (volts, amps, t_0, t_1, t_2, t_3, t_4, t_5, t_w1, t_w2, t_w3, pressure)
) join column_catalogue using (quantity)
group by trial_id, run_start, quantity, agg
