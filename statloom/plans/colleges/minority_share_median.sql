SELECT count(share) AS n_shares, count(*) - count(share) AS n_undefined,
       median(share) AS median_share
FROM minority_shares
