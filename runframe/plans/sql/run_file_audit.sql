with files as (select * from _filed_runs),
bodies as (
  select trial_id, file_name,
    count(distinct line_no) as n_lines,
    count(distinct line_no) filter (logged_at is not null and amount is not null) as n_records,
    count(*) filter (amount is null and cell not in ('', 'NaN')) as n_junk
  from ({_file_cells})
  group by trial_id, file_name
),
heads as (
  select trial_id, file_name,
    string_agg(quantity, ',' order by place) filter (not list_contains(cells, header)) as absent,
    max(len(cells) - list_contains(cells, 'time')::int)
      - count(*) filter (list_contains(cells, header)) as n_ignored
  from ({_file_lines}) join _headers on line_no = 0
  group by trial_id, file_name
),
audited as (
  select trial_id, file_name,
    if(n_records > 0, 'ok', 'no_records') as status,
    coalesce(n_lines, 0) as n_lines,
    coalesce(n_records, 0) as n_records,
    coalesce(n_junk, 0) as n_junk,
    coalesce(absent, '') as absent,
    n_ignored
  from heads left join bodies using (trial_id, file_name)
)
select * exclude (file_content) replace (coalesce(status, 'stray') as status)
from run_files left join audited using (trial_id, file_name)
