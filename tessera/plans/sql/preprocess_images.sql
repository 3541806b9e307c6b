-- Greyscale, then z-score within the image: the classifier features.
with usable as (
    select distinct on (image_id) *
    from labelled_images
    where len(pixels) = 3072
      and list_bool_and([p is not null and isfinite(p) for p in pixels])
), features as (
    select image_id, label, split, source, g,
           case when list_min(g) < list_max(g) then
               [(v - list_avg(g)) / sqrt(list_aggregate(g, 'var_pop')) for v in g]
           end as features
    from (
        select *, [(pixels[i] + pixels[i + 1024] + pixels[i + 2048]) / 3 for i in range(1, 1025)] as g
        from usable
    )
)
select image_id, label, features from features
