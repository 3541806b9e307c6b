-- Unweighted mean of the three channel-planar colour planes of each usable image.
with usable as (
    select distinct on (image_id) *
    from labelled_images
    where len(pixels) = 3072
      and list_bool_and([p is not null and isfinite(p) for p in pixels])
)
select image_id, [(pixels[i] + pixels[i + 1024] + pixels[i + 2048]) / 3 for i in range(1, 1025)] as grey
from usable
