select * from run_results where good and t_s is not null
