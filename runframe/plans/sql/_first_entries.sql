select * from trials qualify entry_id = min(entry_id) over (partition by trial_id)
