with files as (select 0 as trial_id, * from heatup_files where file_name like '%.csv')
select file_name, line_no, logged_at, t_0, t_1, t_2, t_3, t_4, t_5 from ({_file_records})
