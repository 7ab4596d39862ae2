-- The run files as they are after all uploads and deletions.
with versions as (
  select *, 'put' as change_kind from run_files
  union all by name
  select * from run_file_changes
)
select trial_id, file_name, change_id,
  coalesce(file_content, '') as file_content,
  {_run_start} as run_start
from versions
qualify change_kind = 'put' and run_start is not null and 1 = row_number() over (
  partition by trial_id, file_name order by changed_at desc nulls last, change_id desc
)
