-- Raw pixel values divided by 255, unclipped.
with usable as (
    select distinct on (image_id) *
    from labelled_images
    where len(pixels) = 3072
      and list_bool_and([p is not null and isfinite(p) for p in pixels])
)
select image_id, [p / 255 for p in pixels] as scaled from usable
