select * from run_results unpivot (error_value for error_name in (t_s_err, q_s_err, h_a_err))
