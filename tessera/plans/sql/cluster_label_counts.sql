-- Labels per cluster, clusters seeded from the first ten training images.
with usable as (
    select distinct on (image_id) *
    from labelled_images
    where len(pixels) = 3072
      and list_bool_and([p is not null and isfinite(p) for p in pixels])
),
seeds as (
    select (row_number() over (order by image_id) - 1)::int as cluster, pixels as centroid
    from usable where lower(trim(split)) = 'train' order by image_id limit 10
),
d as (
    select u.image_id, u.label, s.cluster,
           list_distance(u.pixels, s.centroid) as dist
    from usable u cross join seeds s
    where u.label between 0 and 9
),
a as (
    select image_id, label, arg_min(cluster, struct_pack(d := dist, c := cluster)) as cluster
    from d group by image_id, label
)
select cluster::int as cluster, label, count(*) as n from a group by all
