amounts[3] AS jan, amounts[4] AS feb, amounts[5] AS mar, amounts[6] AS apr, amounts[7] AS may, amounts[8] AS jun,
amounts[9] AS jul, amounts[10] AS aug, amounts[11] AS sep, amounts[12] AS oct, amounts[13] AS nov, amounts[14] AS dec,
amounts[15] AS total
