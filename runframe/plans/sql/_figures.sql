with folders as (
  select distinct parts[1] as paper_dir, parts[2] as fig_dir
  from (select string_split(file_path, '/') as parts from literature_files)
  where len(parts) >= 3
)
select paper_dir, fig_dir,
  try_cast(project.file_content as json) -> 'datasetColl' as data_sets,
  case
    when contains(paper_dir || fig_dir, '.') then 'hidden'
    when paper.file_path is null then 'no_paper'
    when figure.file_path is null then 'no_fig'
    when project.file_path is null then 'no_data'
    when json_type(data_sets) is distinct from 'ARRAY' then 'bad_json'
    else 'ok'
  end as status
from folders
left join literature_files as paper on paper.file_path = paper_dir || '/paper.toml'
left join literature_files as figure
  on figure.file_path = paper_dir || '/' || fig_dir || '/fig.toml'
left join literature_files as project
  on project.file_path = paper_dir || '/' || fig_dir || '/wpd_project.json'
