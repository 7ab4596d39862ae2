with rules(host, path, verdict) as (
    values ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), places as (
    select row_number() over () as row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, places.host, places.path, rules.host || rules.path as rule,
       coalesce(verdict, 'allow') as verdict
from places left join rules
  on ends_with('.' || places.host, '.' || rules.host) and starts_with(places.path, rules.path)
qualify row_number() over (partition by row_no order by length(rules.host || rules.path) desc) = 1
