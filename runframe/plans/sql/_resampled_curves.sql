with knots as (
  select paper_dir, (paper_dir, fig_dir, dataset) as curve, dt, avg(flux) as flux
  from literature_table
  where dt > 0 and flux > 0
  group by all
),
grid as (select distinct paper_dir, curve, unnest(range(1, 101))::int as superheat from knots)
select grid.*,
  if(below.dt = above.dt, below.flux,
    below.flux + (above.flux - below.flux) * (superheat - below.dt) / (above.dt - below.dt)) as flux
from grid
asof join knots as below on below.curve = grid.curve and superheat::double >= below.dt
asof join knots as above on above.curve = grid.curve and superheat::double <= above.dt
