-- The ten smallest training image ids become centroids 0-9.
with usable as (
    select distinct on (image_id) *
    from labelled_images
    where len(pixels) = 3072
      and list_bool_and([p is not null and isfinite(p) for p in pixels])
)
select (row_number() over (order by image_id) - 1)::int as cluster, image_id, pixels as centroid
from usable where lower(trim(split)) = 'train'
order by image_id limit 10
