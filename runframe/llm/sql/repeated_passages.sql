with texts as materialized (
    select row_number() over () as row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
    from documents
), places as (
    select row_no, unnest(words) as word, generate_subscripts(words, 1) as place from texts
), windows as (
    select *, if(count(*) over ahead = 35, string_agg(word, ' ') over ahead, null) as passage
    from places
    window ahead as (partition by row_no order by place rows between current row and 34 following)
), counted as (
    select *, count(passage) over (partition by passage) > 1 as repeats from windows
), judged as (
    select *, bool_or(repeats) over (partition by row_no order by place rows 34 preceding) as removed
    from counted
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from texts left join judged using (row_no)
group by row_no, doc_id
