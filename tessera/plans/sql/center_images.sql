-- Raw pixel values minus the image's own mean.
with usable as (
    select distinct on (image_id) *
    from labelled_images
    where len(pixels) = 3072
      and list_bool_and([p is not null and isfinite(p) for p in pixels])
)
select image_id, [p - list_avg(pixels) for p in pixels] as centered from usable
