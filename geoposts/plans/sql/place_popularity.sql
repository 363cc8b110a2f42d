-- Posts, owners and total views of every place, most viewed first.
select cast(row_number() over (order by sum(views) desc nulls last, place_id) as integer) as place_rank,
       place_id, count(*) as n_posts, count(distinct owner) as n_owners, cast(sum(views) as bigint) as total_views
from posts
where place_id is not null
group by place_id
