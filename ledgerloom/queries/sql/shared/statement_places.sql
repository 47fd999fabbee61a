-- The reported rows with their section of the statement, and the statement's fixed lines.
placed AS (
    SELECT *, list_position(['Revenue', 'COGS', 'Opex', 'Other'], pnl_group) AS section
    FROM reported JOIN dim_account USING (account_code)
),
-- Accounts take the places 12, 22, 32 and 42.
captions (place, line_item, first_section, last_section) AS (
    VALUES (11, 'REVENUE', NULL, NULL), (13, 'Total Revenue', 1, 1), (20, '', NULL, NULL),
        (21, 'COST OF GOODS SOLD (COGS)', NULL, NULL), (23, 'Total COGS', 2, 2), (24, 'Gross Profit', 1, 2),
        (30, '', NULL, NULL), (31, 'OPERATING EXPENSES (OPEX)', NULL, NULL), (33, 'Total Operating Expenses', 3, 3),
        (34, 'EBITDA', 1, 3), (40, '', NULL, NULL), (41, 'OTHER INCOME / (EXPENSE)', NULL, NULL),
        (43, 'Total Other', 4, 4), (44, 'Net Income', 1, 4)
)
