-- Pairs of boxes whose closed rectangles intersect, with the overlap area.
SELECT a.zone AS zone_a, b.zone AS zone_b,
       (least(a.north, b.north) - greatest(a.south, b.south)) * (least(a.east, b.east) - greatest(a.west, b.west)) AS overlap_area
FROM zones a JOIN zones b ON a.zone < b.zone
WHERE greatest(a.south, b.south) <= least(a.north, b.north) AND greatest(a.west, b.west) <= least(a.east, b.east)
