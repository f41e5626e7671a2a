SELECT *, rank() OVER (ORDER BY cnt_bene_id DESC) AS volume_rank
FROM listed
ORDER BY cnt_bene_id DESC, tin
