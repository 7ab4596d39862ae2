select *, {_run_start} as run_start from run_files where run_start is not null
