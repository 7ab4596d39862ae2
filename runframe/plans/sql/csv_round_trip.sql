select run_tails.*, trial_date, specimen, good, remark
from run_tails left join _first_entries using (trial_id)
