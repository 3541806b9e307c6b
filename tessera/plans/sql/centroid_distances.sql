-- Distance from every usable image to every centroid of the stored k-means model.
with usable as (
    select distinct on (image_id) *
    from labelled_images
    where len(pixels) = 3072
      and list_bool_and([p is not null and isfinite(p) for p in pixels])
), committed as (
    select distinct model, version from model_versions where status = 'committed'
),
classifier_ok as (
    select model, version from classifier_weights
    where model in ('perceptron', 'sgd', 'passive_aggressive')
    group by model, version
    having count(*) = 10 and count(distinct class) = 10
       and bool_and(class between 0 and 9 and len(w) = 1024
                    and list_bool_and([x is not null and isfinite(x) for x in w]) and isfinite(b))
),
kmeans_ok as (
    select model, version from cluster_centroids
    where model = 'kmeans'
    group by model, version
    having count(*) >= 1 and min(cluster) = 0 and max(cluster) = count(*) - 1
       and count(distinct cluster) = count(*)
       and bool_and(len(centroid) = 3072 and list_bool_and([x is not null and isfinite(x) for x in centroid]))
),
chosen as (
    select model, max(version) as version
    from (select * from classifier_ok union all select * from kmeans_ok) u
    where (model, version) in (select (model, version) from committed)
    group by model
), centroids as (
    select c.cluster, c.centroid
    from cluster_centroids c join chosen using (model, version)
    where c.model = 'kmeans'
)
select u.image_id, c.cluster,
       list_distance(u.pixels, c.centroid) as distance
from usable u cross join centroids c
