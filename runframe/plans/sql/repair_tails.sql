with unrepaired as (select *, 'all' as scope from run_tails)
select * exclude (n_unfilled) from ({_filled})
