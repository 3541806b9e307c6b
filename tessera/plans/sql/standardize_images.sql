-- Z-scores within each image by its population standard deviation; null when flat.
with usable as (
    select distinct on (image_id) *
    from labelled_images
    where len(pixels) = 3072
      and list_bool_and([p is not null and isfinite(p) for p in pixels])
)
select image_id,
       case when list_min(pixels) < list_max(pixels) then
           [(p - list_avg(pixels)) / sqrt(list_aggregate(pixels, 'var_pop')) for p in pixels]
       end as z
from usable
