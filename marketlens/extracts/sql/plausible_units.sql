SELECT *
FROM units
QUALIFY area < quantile_disc(area, 0.99) OVER ()
    AND coalesce(rooms < quantile_disc(rooms, 0.99) OVER (), true)
    AND coalesce(balconies < quantile_disc(balconies, 0.99) OVER (), true)
    AND coalesce(ceiling_height < quantile_disc(ceiling_height, 0.99) OVER (), true)
    AND coalesce(ceiling_height > quantile_disc(ceiling_height, 0.01) OVER (), true)
