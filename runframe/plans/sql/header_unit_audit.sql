with files as (select * from _filed_runs),
uses as (
  select header,
    regexp_replace(header, '^(.*) \(.*\)$', '\1') as source_name,
    regexp_extract(header, '^.* \((.*)\)$', 1) as unit,
    count(distinct (trial_id, file_name)) as n_files,
    count(distinct trial_id) as n_trials,
    min(run_start) as first_run,
    max(run_start) as last_run
  from (select *, unnest(cells) as header from ({_file_lines}) where line_no = 0)
  where header != ''
  group by header
)
select header, uses.source_name, unit, quantity,
  case
    when quantity is null then 'unknown'
    when uses.source_name != known.source_name then 'wrong_case'
    when unit != units then 'wrong_unit'
    else 'known'
  end as verdict,
  n_files, n_trials, first_run, last_run
from uses left join column_catalogue as known
  on lower(uses.source_name) = lower(known.source_name)
  and strlen(uses.source_name) = strlen(known.source_name)
