"""Check the accounting system's field paths and limits, listed independently of the schemas other tests share."""

import pytest

from tallyhouse.sources.tables import EXTRACTED_TABLES

_CATEGORY_FIELDS = "id! name!:255 defaultCategory parentName:255"

# Each entity's JSON paths in column order. `!` marks a required field, and `:N` is the maximum string length.
SOURCE_FIELDS = {
    "customerCategory": _CATEGORY_FIELDS,
    "itemCategory": _CATEGORY_FIELDS,
    "warehouse": """
        id! name!:255 street:255 city:100 province:100 country:100 zipCode:20 pic:255 scrapWarehouse suspended
    """,
    "customer": """
        id! name!:255 customerNo:100 categoryName:255 email:255 mobilePhone:50 workPhone:50 npwpNo:50 pkpNo:50
        billAddress.street:255 billAddress.city:100 billAddress.province:100 billAddress.country:100
        billAddress.zipCode:20 currency.code:10 term.name:255 defaultIncTax customerLimitAge customerLimitAgeValue
        customerLimitAmount customerLimitAmountValue priceCategory.name:255 discountCategory.name:255 branchId
        branchName:255
    """,
    "item": """
        id! no:100 name!:255 itemType!:50 itemCategory.name:255 upcNo:100 unitPrice vendorPrice unit1.name:100
        vendorUnit.name:100 defaultDiscount:50 usePpn manageSN controlQuantity salesGlAccount.no:100
        cogsGlAccount.no:100 inventoryGlAccount.no:100 weight notes
    """,
    "invoice": """
        id! number:100 transDate dueDate shipDate customer.id customer.name:255 subTotal totalAmount outstanding
        status:50 approvalStatus:50 poNumber:100 salesOrderId deliveryOrderId paymentTerm.id paymentTerm.name:255
        currency.id currency.code:10 rate branchId branchName:255 createdBy:255 printedTime
    """,
    "invoiceDetail": """
        id! item.id item.no:100 item.name:255 item.itemCategoryId quantity itemUnit.id itemUnit.name:100 unitRatio
        unitPrice grossAmount salesAmount warehouse.id warehouse.name:255 salesOrderDetailId deliveryOrderDetailId seq
    """,
}


@pytest.mark.parametrize("table", EXTRACTED_TABLES, ids=repr)
def test_declared_fields_match_source_schema(table):
    declared_fields = [
        field.json_path
        + "!" * field.required
        + (f":{field.limit}" if field.limit else "")
        for field in table.fields
        if field.in_json
    ]
    assert declared_fields == SOURCE_FIELDS[table.entity].split()
