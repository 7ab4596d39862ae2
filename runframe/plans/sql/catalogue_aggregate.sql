select trial_id, run_start, quantity, agg, {_catalogued_amount} as amount
from _readings join column_catalogue using (quantity)
group by trial_id, run_start, quantity, agg
