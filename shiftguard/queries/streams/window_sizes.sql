-- uses: punctual_rows
SELECT feed, batch_no, count(*) AS n_rows,
       (SELECT count(*) FROM punctual_rows p WHERE p.feed = w.feed AND p.batch_no = w.batch_no) AS batch_size
FROM weekly_rows w
GROUP BY feed, batch_no
