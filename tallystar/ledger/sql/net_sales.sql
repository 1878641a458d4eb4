-- uses: net_groups
SELECT * FROM net_groups WHERE quantity <> 0 OR amount <> 0
