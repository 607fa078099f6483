select * exclude (cik, total_assets, cash, ttm_ebitda, ttm_interest)
from credit_ratios where year(period_end) >= 2022
