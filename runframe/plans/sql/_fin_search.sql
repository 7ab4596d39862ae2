-- Included where `points` (problem, part, x, y, w, k) is defined: one h_a per problem, and t_s and
-- q_s for each of its parts. A grid finds the valley, and bisection on the slope its floor.
with recursive brackets (problem, low, high) as (
  select problem, greatest(arg_min(h, misfit) - 5, 0), least(arg_min(h, misfit) + 5, 200)
  from (
    with tried as (select distinct problem, unnest(range(0, 201, 5))::double as h from points)
    select problem, h, sum(w * residual * residual) as misfit from ({_fin_trial}) group by all
  )
  group by problem
  union all
  select problem, if(falling, h, low), if(falling, high, h)
  from (
    with tried as (select *, (low + high) / 2 as h from brackets where high - low > 1e-10)
    select problem, low, high, h, sum(w * residual * by_h) > 0 as falling
    from ({_fin_trial})
    group by all
  )
),
tried as (
  select problem, if(min(high) = 200, 200, max(low)) as h from brackets group by problem
)
select problem, part, max(t_s) as t_s, max(q_s) as q_s, h as h_a from ({_fin_trial}) group by all
